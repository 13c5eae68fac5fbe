"""DataFrame-to-DataFrame transforms: cleaning, enrichment, marts, reports, checks, profiles, monitoring."""
