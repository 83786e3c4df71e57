SELECT * REPLACE ('pending' AS status) FROM to_process
