"""The economic activity classification and its tourism subset."""
