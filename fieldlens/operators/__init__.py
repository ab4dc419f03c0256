"""DataFrame-to-DataFrame operators: visibility, summaries, drill-down, quality,
surveys and uploads."""
