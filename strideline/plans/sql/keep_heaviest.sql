SELECT * FROM heaviest
