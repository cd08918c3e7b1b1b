-- Consumer view of every inventory snapshot (profile bound to every snapshot).
SELECT * FROM cv
