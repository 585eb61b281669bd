"""The jobs, one package per subject. Each `queries` module runs them on a folder of input tables."""
