"""Column expressions shared by the jobs. Each returns a ``Column``; none runs Python per row."""
