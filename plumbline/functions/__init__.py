"""Column expressions, and the small NumPy routines that tasks apply to one block of rows."""
