"""What jobs need from the cluster: a session, shared scratch space, size limits and a log."""
