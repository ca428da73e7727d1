"""The jobs, as DataFrame -> DataFrame functions grouped by domain."""
