"""Bank closure reports and analyses, built from fetched listing pages and closure records."""
