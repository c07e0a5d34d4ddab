"""Related movies and recommendations, computed exactly from rating history. No user is excluded by activity level."""
