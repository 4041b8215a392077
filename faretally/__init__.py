"""PySpark jobs for taxi earnings net of fuel and for lottery number frequencies."""

__version__ = "0.1.0"
