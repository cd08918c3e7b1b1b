-- After the whole stream the context equals the key-value device context.
SELECT * FROM bc
