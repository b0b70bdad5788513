"""Writers: report CSV files in the report dialect."""
