"""Column expressions shared by the operators: timestamps, messages, rates and risk bands."""
