"""Daily collection: validate and land the API's snapshot responses, and record every attempt."""
