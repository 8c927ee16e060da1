"""The warehouse layers: raw (ods), detail (dwd), daily summary (dws) and marts (ads)."""
