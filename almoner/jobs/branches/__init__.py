"""Branch office reports, each built from that branch's delivery folder."""
