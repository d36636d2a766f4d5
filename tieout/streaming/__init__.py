"""Streaming jobs that update results as files, rows and questions arrive.

Each job writes its result and checkpoint under one ``store`` folder and resumes from there on restart.
With a trigger ``interval`` such as "1 minute" it runs until stopped; otherwise it processes the available data and exits.
"""
