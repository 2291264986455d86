"""Flight order pipelines that turn raw export lines and feeds into clean records, reports and models."""
