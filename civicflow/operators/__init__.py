"""DataFrame -> DataFrame operators: staging, marts, quality, reports, audits."""
