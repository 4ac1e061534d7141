"""Detection and removal of exact and near-duplicate documents."""
