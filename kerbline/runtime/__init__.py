"""The session and its surroundings: settings, folders, scratch space and size estimates."""
