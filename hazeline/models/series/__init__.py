"""Per-location fitting and forecasting for ARIMA, VARMA and VARMAX models.

No task ever holds a full history. Spark splits each series into blocks of bounded length, NumPy
reduces each block to a few small matrices, and Spark groups those matrices by series.
"""
