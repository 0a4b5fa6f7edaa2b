"""DataFrame -> DataFrame operators, generic over key, time and measure columns."""
