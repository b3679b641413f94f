"""NumPy solvers for small per-model matrices, called inside Spark tasks.

Throughout, `x` has one row per input and one column per day, and `y` one value per day.
"""
