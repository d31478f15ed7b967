"""Jobs that build and maintain a warehouse. All are safe to interrupt and rerun."""
