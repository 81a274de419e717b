"""DataFrame operators: staging models, marts, checks, lineage and activity analytics."""
