"""Writers and the versioned table workspace."""
