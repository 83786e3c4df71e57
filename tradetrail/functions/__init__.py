"""Column expressions that parse text, times, amounts, JSON and XML without ever failing a job."""
