"""Data quality reports for the inputs and the conflation results."""
