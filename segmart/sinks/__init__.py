"""Writers: atomically replaced folders, assignment tables, quarantine tables."""
