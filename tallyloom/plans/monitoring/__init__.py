"""Jobs that evaluate and audit logged predictions."""
