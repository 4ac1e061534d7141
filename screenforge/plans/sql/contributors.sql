SELECT * FROM datasets WHERE dataset IN (SELECT dataset FROM experiments)
