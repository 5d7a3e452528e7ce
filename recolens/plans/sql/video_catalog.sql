-- needs: catalog
SELECT video_id, published_at, channel_id, category_title FROM catalog
