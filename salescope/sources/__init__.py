"""Where sales rows, messages and stored results are read from."""
