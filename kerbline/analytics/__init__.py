"""Read-only analyses of the request table."""
