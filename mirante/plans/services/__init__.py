"""Monthly services index jobs based on saved responses from the statistics API."""
