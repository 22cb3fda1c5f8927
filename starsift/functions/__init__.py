"""Column expressions and small numeric kernels used by the operators."""
