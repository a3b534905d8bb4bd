"""Where results and messages are written."""
