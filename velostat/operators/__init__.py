"""DataFrame -> DataFrame operators; each covers every station in one job."""
