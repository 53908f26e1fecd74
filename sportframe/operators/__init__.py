"""DataFrame -> DataFrame operators, generic over key, order and side columns."""
