SELECT * FROM load
