"""Column expressions and NumPy kernels that run on executors."""
