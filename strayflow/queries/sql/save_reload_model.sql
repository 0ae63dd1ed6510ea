SELECT cluster_no, slot, feature, bucket_no, value, threshold
FROM primary_slots
JOIN slot_list USING (slot)
JOIN models ON model_name = 'primary'
