"""Statistical models trained on the change history."""
