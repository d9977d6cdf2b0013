"""ETL jobs that load exports and landing files through bronze, silver and gold to publishing."""
