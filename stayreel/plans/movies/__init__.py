"""Movie rating analytics by genre, movie and user."""
