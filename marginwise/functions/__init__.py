"""Column expressions shared by the operators. None of them runs a job."""
