"""DataFrame -> DataFrame operators: filling, scaling, clustering, scoring, audits."""
