"""Jobs that parse session and application logs and diagnose session failures."""
