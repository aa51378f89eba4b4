SELECT * FROM newest_snapshots
