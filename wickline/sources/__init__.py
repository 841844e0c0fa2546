"""Reading input tables and parsing raw JSON payloads into typed rows."""
