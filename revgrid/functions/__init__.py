"""Column expressions shared by the operators: order days, date windows and text rules."""
