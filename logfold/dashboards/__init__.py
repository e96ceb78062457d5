"""Dashboard panel queries over each log family's five-minute view."""
