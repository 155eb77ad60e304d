"""Storage for scratch and published tables on a shared file system."""
