"""Reports on client and driver ratings."""
