SELECT * FROM spoofs
