"""Reports on ride origins, destinations and routes."""
