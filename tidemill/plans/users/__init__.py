"""User pipelines that build exports, counts and histories from API responses and user records."""
