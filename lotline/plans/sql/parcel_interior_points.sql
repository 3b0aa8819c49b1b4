-- uses: interior_points
SELECT fid, parcelid, x, y FROM parcels JOIN interior_points USING (fid) WHERE edition = 'stored'
