"""Job plans: raw tables in, finished query results out."""
