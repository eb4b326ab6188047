"""Multi-stage workflows: the medallion pipeline and silver rollback."""
