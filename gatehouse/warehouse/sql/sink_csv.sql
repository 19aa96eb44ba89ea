SELECT * FROM app_logs
