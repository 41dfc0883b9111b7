"""Tourism provider registry jobs: directory publishing, change history and deduplication."""
