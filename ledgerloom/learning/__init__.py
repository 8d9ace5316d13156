"""Models trained on the service's own data as substitutes for external NLP services."""
