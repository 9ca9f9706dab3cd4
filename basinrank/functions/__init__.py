"""Column expressions, plus the F and t distributions used in regression reports."""
