"""Point-in-time analysis: sale versions, price history, restatements and ingestion timeliness."""
